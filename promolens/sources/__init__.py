"""Readers and writers for report files, email creatives, sheets and stored tables."""
