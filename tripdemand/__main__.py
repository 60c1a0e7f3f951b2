"""Entry point for ``python -m tripdemand``; see :mod:`tripdemand.cli`."""

from tripdemand.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
