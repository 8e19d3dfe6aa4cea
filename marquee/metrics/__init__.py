"""The five daily metric tables, all derived from the snapshots."""
