"""Operations that prepare training text: filtering, deduplication, tokens, packing and archives."""
