"""Readers: stored tables, topic and shard streams, line streams and file replays."""
