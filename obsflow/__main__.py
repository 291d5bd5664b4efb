"""``python -m obsflow``: the command-line runner of :mod:`obsflow.cli`."""

from obsflow.cli import main

main()
