"""Writers: the aggregate table, topic-shaped folders, quarantine tables."""
