"""Entry point for ``python -m footreach``."""

from footreach.cli import main

main()
