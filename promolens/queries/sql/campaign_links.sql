-- Each campaign once for its program and once for its target group.
SELECT campaign_key, 'program ' || program_id AS link FROM campaign_detail WHERE program_id != ''
UNION ALL
SELECT campaign_key, 'group ' || target_group_id FROM campaign_detail WHERE target_group_id != ''
