"""Entry point for ``python -m curbline``."""

from curbline.cli import main

main()
