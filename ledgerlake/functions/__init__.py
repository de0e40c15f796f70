"""Column helpers shared by the jobs."""

from ledgerlake.functions.columns import *
