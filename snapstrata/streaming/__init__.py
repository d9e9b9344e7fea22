"""Structured Streaming jobs.

Each job takes a streaming DataFrame, processes all available data and stops. When restarted on the
same lake, it resumes from its checkpoint without losing or duplicating rows. The ``stream_*``
functions run these jobs on the retail tables in a data directory.

A stream must be the only writer to its entity's tables. To load a source into one lake in both batch
and streaming mode, give the stream an ``Entity.variant`` with a distinct name.
"""
