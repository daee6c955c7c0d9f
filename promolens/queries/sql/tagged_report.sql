-- The campaigns of the current report with their tags.
SELECT *, list_filter(string_split(coalesce(all_models, ''), ','), lambda m: m != '') AS pieces
FROM reconciled_tags WHERE scope = 'report'
