-- The ranked product list of each text that has one.
SELECT creative_path, list(model ORDER BY model_rank) AS text_list FROM tag_creatives GROUP BY ALL
