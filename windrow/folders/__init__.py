"""Migrate the output folders of single-machine loaders."""
