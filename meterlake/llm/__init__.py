"""Text corpus preprocessing for language model training. Nothing else in meterlake depends on this package.

Every operator takes and returns DataFrames. Null texts are treated as empty, and texts are never truncated. Output
columns overwrite input columns of the same name.
"""

from meterlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
