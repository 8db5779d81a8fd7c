"""Detect coordinated trading by insiders.

Spark jobs that parse US Form 4 filings and Swedish register pages into trade tables and flag
days on which multiple parties traded the same issuer at nearly the same price.
"""

__version__ = "0.2.0"
