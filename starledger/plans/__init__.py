"""Multi-stage pipelines: quality-gated publishing and the end-to-end monthly refresh."""
