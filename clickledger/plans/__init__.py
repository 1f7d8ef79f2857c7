"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write (sinks, streams) write below the session's shared checkpoint
folder and return what they read back.
"""
