"""DuckDB SQL restating queries over the food images."""

IMAGE_CONTENT_AUDIT_SQL = r"""
WITH named AS (
    SELECT DISTINCT list_name, 'food-images/images/' || item || '.jpg' AS image_path, split_part(item, '/', 1) AS label
    FROM (SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS item FROM image_lists) WHERE item <> ''
), images AS (
    SELECT n.image_path, n.label, bool_or(n.list_name = 'train') AS in_train, bool_or(n.list_name = 'test') AS in_test, any_value(c.content) AS content
    FROM named n LEFT JOIN image_contents c ON c.path = n.image_path GROUP BY ALL
), checked AS (
    SELECT *, hex(content) AS digits,
           CASE WHEN content IS NULL THEN 'missing' WHEN octet_length(content) = 0 THEN 'empty'
                WHEN octet_length(content) >= 45 AND starts_with(hex(content), '89504E470D0A1A0A') AND ends_with(hex(content), '0000000049454E44AE426082') THEN 'ok'
                ELSE 'damaged' END AS status
    FROM images
), groups AS (
    SELECT digits, count(*) AS copies, bool_or(in_train) AND bool_or(in_test) AS in_both_lists, count(DISTINCT label) AS labels
    FROM checked WHERE status = 'ok' GROUP BY digits
)
SELECT c.image_path, c.label, c.status,
       CASE WHEN c.status = 'ok' THEN ('0x' || substr(c.digits, 33, 8))::BIGINT END AS width,
       CASE WHEN c.status = 'ok' THEN ('0x' || substr(c.digits, 41, 8))::BIGINT END AS height,
       g.copies, g.in_both_lists, g.labels
FROM checked c LEFT JOIN groups g ON c.status = 'ok' AND g.digits = c.digits
"""

# The reports below read views named after the queries that they build on.

IMAGE_MANIFEST_SUMMARY_SQL = """
WITH sizes AS (SELECT count(*) AS n FROM image_manifest GROUP BY label)
SELECT count(*) AS total_items, count(*) FILTER (split = 'train') AS train_items, count(*) FILTER (split = 'test') AS test_items, count(DISTINCT label) AS unique_classes,
       count(*) FILTER (NOT "exists") AS missing_images, round_even(100.0 * count(*) FILTER (NOT "exists") / count(*), 2) AS missing_pct,
       (SELECT avg(n) FROM sizes) AS size_mean, (SELECT stddev_samp(n) FROM sizes) AS size_std,
       round_even(100.0 * count(*) FILTER (NOT "exists") / count(*), 2) <= 20 AND count(DISTINCT label) >= 10 AS passed,
       (SELECT stddev_samp(n) > avg(n) / 2 FROM sizes) AS imbalance_warning
FROM image_manifest
"""

CLASS_DISTRIBUTION_SQL = """
WITH sizes AS (SELECT label, count(*) AS count FROM image_manifest GROUP BY label)
SELECT *, (SELECT count(*) FROM sizes) AS num_classes, (SELECT round_even(avg(count), 1) FROM sizes) AS mean_size, (SELECT round_even(stddev_samp(count), 1) FROM sizes) AS std_size,
       (SELECT label FROM sizes ORDER BY count DESC, label LIMIT 1) AS largest_class, (SELECT label FROM sizes ORDER BY count, label LIMIT 1) AS smallest_class
FROM sizes
"""

CLASS_BALANCE_SQL = """
WITH sizes AS (SELECT label, count(*) AS count FROM image_manifest GROUP BY label),
s AS (SELECT avg(count) AS mean_size, stddev_samp(count) AS std_size, median(count) AS median_size, round_even(max(count) / min(count), 2) AS imbalance_ratio FROM sizes)
SELECT label, count, CASE WHEN count < greatest(1, mean_size - 2 * std_size) THEN 'under' WHEN count > mean_size + 2 * std_size THEN 'over' ELSE 'normal' END AS status,
       mean_size, std_size, median_size, imbalance_ratio
FROM sizes, s
"""

CONFIDENCE_BY_CLASS_SQL = """
SELECT true_label, round_even(avg(confidence), 4) AS mean_confidence, round_even(stddev_samp(confidence), 4) AS std_confidence, count(*) AS count,
       CASE WHEN avg(confidence) < 0.7 THEN 'low' WHEN avg(confidence) > 0.9 THEN 'high' ELSE 'normal' END AS band,
       (SELECT round_even(avg(confidence), 4) FROM vision_predictions) AS overall_mean
FROM vision_predictions WHERE confidence IS NOT NULL GROUP BY true_label
"""

SPLIT_SKEW_SQL = """
WITH t AS (SELECT count(*) FILTER (part = 'train') AS tr, count(*) FILTER (part = 'val') AS va FROM image_split),
d AS (SELECT label, count(*) FILTER (part = 'train') AS a, count(*) FILTER (part = 'val') AS b, abs(a / any_value(tr) - b / any_value(va)) AS diff FROM image_split, t GROUP BY label)
SELECT sum(a)::BIGINT AS train_rows, sum(b)::BIGINT AS val_rows, count(*) FILTER (a > 0) AS train_classes, count(*) FILTER (b > 0) AS val_classes,
       round_even(100 * max(diff), 3) AS max_diff_pct, (SELECT label FROM d ORDER BY diff DESC, label LIMIT 1) AS max_diff_class, round_even(100 * avg(diff), 3) AS mean_diff_pct
FROM d
"""

FOOD_BIAS_ALERTS_SQL = """
SELECT *, value > threshold AS alert FROM (
  SELECT 'class_imbalance_ratio' AS "check", max(imbalance_ratio)::DOUBLE AS value, 3.0::DOUBLE AS threshold FROM class_balance
  UNION ALL SELECT 'under_represented_classes', count(*) FILTER (status = 'under'), 0 FROM class_balance
  UNION ALL SELECT 'split_skew_pct', max(max_diff_pct), 1 FROM split_skew
  UNION ALL SELECT 'low_confidence_classes', count(*) FILTER (band = 'low'), 5 FROM confidence_by_class)
UNION ALL SELECT 'normalized_accuracy', accuracy, 0.8, accuracy < 0.8 FROM label_accuracy WHERE mode = 'normalized' AND label = '__all__'
"""
