"""Read-only reports on tags, rules, stored tables and customer behaviour."""
