"""Models for a binary (0/1) ``label``. Every ``fit_*`` function returns a :class:`~.base.Model`."""
