"""Writers: training shards in batch order and per-task prediction exports."""
