"""Column expressions shared by all feeds: text decoding, numbers, times, sun and pointing."""
