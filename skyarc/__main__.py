"""Entry point for ``python -m skyarc`` and ``spark-submit``."""

from skyarc.cli import main

raise SystemExit(main())
