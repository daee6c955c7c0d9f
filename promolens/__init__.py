"""Tag marketing campaigns with the products they promote and measure how customers respond."""

__version__ = "0.1.0"
