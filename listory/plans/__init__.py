"""End-to-end pipelines and the runnable jobs built on them."""
