"""Preparing text for language-model training."""

import sys

from canopy.session import ship_by_value

# Workers of a cluster run these operators' functions without having the package.
ship_by_value(sys.modules[__name__])
