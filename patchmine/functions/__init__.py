"""Scalar column expressions, evaluated in the JVM except for the Arrow UDFs in ``code``."""
