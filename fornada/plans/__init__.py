"""DataFrame transformations that derive each star schema table from the sources.

Publishing is handled separately by `fornada.mart`.
"""
