"""Readers of the stored tables, decoders of band segments, catalogues and sinks."""
