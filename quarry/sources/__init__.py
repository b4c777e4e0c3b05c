"""Sources: text folders, key/value lines, staged and curated trip tables."""
