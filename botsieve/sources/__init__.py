"""Event sources: tables, text files, topics, clocks, replays and synthetic traffic."""
