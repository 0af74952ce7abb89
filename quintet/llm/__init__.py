"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame and returns it with result columns added. Input columns pass through unchanged, unless
a result column of the same name replaces them. The rest of the library does not depend on this package.
"""

from quintet.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
