"""Structured Streaming jobs that update results incrementally. All process late data and recover after restarts."""
