"""Structured Streaming jobs. Every job reads arriving files with a declared schema,
keeps its progress in a checkpoint folder and can be stopped and restarted at any
point without losing or double counting rows."""
