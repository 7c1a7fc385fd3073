"""Message topics: validating and deriving streams, archiving, routing, replaying and tracking offsets."""
