"""Makes the package runnable with ``python -m skyledger`` or spark-submit."""

from skyledger.cli import main

main()
