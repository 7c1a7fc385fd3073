"""Market price jobs: daily stock bars, streaming ticks with sliding-window metrics, and coin snapshots."""
