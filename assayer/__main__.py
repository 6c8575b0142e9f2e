"""Entry point for `python -m assayer`."""

from assayer.cli import main

main()
