"""Time series analyses of bed availability, equipment and notices."""
