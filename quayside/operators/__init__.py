"""DataFrame-to-DataFrame building blocks: routing, snapshots, registration,
batching, ordering, typing and ledger selections."""
