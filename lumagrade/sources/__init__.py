"""Readers and writers: input tables, file trees, manifests, checkpoints and published outputs."""
