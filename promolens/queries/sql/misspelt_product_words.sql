-- Every word against every product line. DuckDB's edit distance counts bytes, so edits are spelt out.
WITH lines AS (
    SELECT DISTINCT regexp_extract(lower(model), '\p{L}+') AS product_line
    FROM usable_text_rules WHERE length(product_line) >= 5
), words AS (
    SELECT creative_path, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM normalized_creatives
), near AS (
    SELECT word, product_line
    FROM (SELECT word FROM words EXCEPT SELECT product_line FROM lines), lines
    WHERE abs(length(word) - length(product_line)) <= 1 AND list_bool_or(list_transform(
        range(1, length(product_line) + 2),
        lambda i: word = left(product_line, i - 1) || substr(product_line, i + 1)
            OR left(word, i - 1) || substr(word, i + 1)
                IN (product_line, left(product_line, i - 1) || substr(product_line, i + 1))))
), tagged AS (
    SELECT DISTINCT creative_path, regexp_extract(lower(model), '\p{L}+') AS product_line, true AS has_tag
    FROM tag_creatives
)
SELECT word, product_line, count(*) AS occurrences, count(DISTINCT creative_path) AS texts,
    count(DISTINCT creative_path) FILTER (has_tag IS NULL) AS untagged_texts
FROM words JOIN near USING (word) LEFT JOIN tagged USING (creative_path, product_line)
GROUP BY word, product_line
