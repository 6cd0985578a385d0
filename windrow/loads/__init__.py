"""Jobs that load data into a store: snapshots, windowed events, consolidation, request queues."""
