"""Jobs: per-feed layer transforms, pipelines, summaries, dimensions and reports."""
