"""DataFrame-to-DataFrame transformations.

Operators do not write published tables. Some trigger Spark jobs eagerly, to compute input
statistics or to materialize an intermediate result in scratch space.
"""
