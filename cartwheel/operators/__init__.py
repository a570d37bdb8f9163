"""DataFrame -> DataFrame steps. Each works the same on batch and streaming frames
unless its docstring says otherwise."""
