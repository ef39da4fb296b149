"""Reading raw tables and writing snapshots, serving text and models."""
