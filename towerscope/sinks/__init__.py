"""Writers.  Every streaming writer is idempotent per micro-batch: a batch
replayed after a restart rewrites exactly the data it wrote before."""
