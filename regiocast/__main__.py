"""Entry point for ``python -m regiocast``."""

from regiocast.cli import main

main()
