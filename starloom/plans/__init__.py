"""Load plans: the sequences of reads and writes that ingest batches into a warehouse."""
