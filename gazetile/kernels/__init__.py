"""NumPy helpers that run inside tasks on one Arrow batch.

They hold only what a single row needs and SQL cannot say: cutting, mending, thinning or covering one geometry, and
finding where the few edges of one joined row touch. Bringing rows together is left to `gazetile.operators`.

A position is a complex number `x + yj`, which NumPy compares, sorts and hashes as one value.
"""
