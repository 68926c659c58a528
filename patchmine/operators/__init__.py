"""DataFrame transformations used by the jobs and analyses.

Functions that build large expressions are cached. Building one expression takes thousands of JVM calls, which a
streaming job would otherwise repeat for every micro-batch.
"""
