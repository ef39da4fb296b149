"""Runnable jobs. Each takes (spark, data_dir, out_dir=None, **params),
reads the raw tables of `data_dir` and returns its result DataFrame. Files that
the job writes go to `out_dir` or, without one, to its own folder under the shared checkpoint folder."""
