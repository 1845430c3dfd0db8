"""Entry point for ``python -m afterdesk`` and ``spark-submit``."""

from afterdesk.cli import main

if __name__ == "__main__":
    main()
