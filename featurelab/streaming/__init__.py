"""Incremental jobs: per-loan results kept up to date as rows arrive, restartable from saved
progress."""
