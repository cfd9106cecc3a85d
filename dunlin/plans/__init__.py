"""End-to-end pipelines (``pipelines``) and ready-to-run jobs over a table root (``jobs``)."""
