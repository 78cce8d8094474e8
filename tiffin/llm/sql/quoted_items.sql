-- The benchmark items that a document quotes word for word, in any case.
SELECT doc_id, item_id
FROM (SELECT doc_id, lower(text) AS whole FROM documents) AS texts
JOIN (SELECT item_id, lower(text) AS item FROM benchmark) AS items ON contains(whole, item)
