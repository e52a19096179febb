"""chatterlens: chat-log sentiment analytics as composable Spark DataFrame jobs.

The library parses raw chat log lines, pseudonymises users, scores message
sentiment, profiles channels and users, infers what each emote means from the
messages that use it, and relates sentiment to activity, repetition, audience
size and emote count.  Every function takes and returns DataFrames; nothing is
collected to the driver except scalars and bounded lookup tables.
"""

__version__ = "0.1.0"
