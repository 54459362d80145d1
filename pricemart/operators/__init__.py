"""DataFrame transformations.

Most are lazy. A few eagerly compute input statistics or write a scratch table to the shared folder.
"""
