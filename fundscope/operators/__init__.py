"""DataFrame -> DataFrame transformations over grant, award and subaward tables."""
