"""Structured Streaming jobs over the landed feeds.

Every job reads its input as a file stream, checkpoints consumed offsets and
resumes from the checkpoint after a stop. Jobs that keep a keyed table write
each micro-batch into its own folder with overwrite semantics, so a batch
processed twice leaves the same files; readers fold the folders by the
stored arrival order, so the result does not depend on how input was batched.
"""
