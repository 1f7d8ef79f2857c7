"""DataFrame -> DataFrame operators; each works on a table or a stream alike
unless its docstring says it needs a whole table."""
