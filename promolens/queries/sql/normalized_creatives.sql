-- Non-empty texts with LF line ends, in lower case by the full Unicode rules.
SELECT creative_path,
    lower(replace(regexp_replace(text, '\r\n?', chr(10), 'g'), chr(304), 'i' || chr(775))) AS text
FROM creatives WHERE text != ''
