"""DataFrame transformations on typed rows, independent of paths and file formats.

Operators that reuse an intermediate result or scan it for hot keys materialize it in scratch
storage, so they trigger Spark jobs eagerly when called.
"""
