"""Jobs that fit models and estimate distributions to calibrate and complement validation rules."""
