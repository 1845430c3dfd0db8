"""End-to-end pipelines that run the three audits and publish their findings."""
