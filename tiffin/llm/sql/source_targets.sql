-- Each document's words, with its source's words and target. Sources run out in the order of
-- their words per weight, and the rest share what those leave.
WITH sizes AS (
  SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
  FROM documents
), sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
    (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
  FROM sizes GROUP BY source
), levels AS (
  SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ())
    / sum(weight) OVER rest AS level
  FROM sources
  WINDOW rest AS (ORDER BY source_size / weight DESC, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
  round(least(3 * source_size, weight * (SELECT max(level) FROM levels)), 3) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
