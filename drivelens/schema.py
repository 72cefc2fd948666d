"""Channel catalogue of the telemetry tables and the fixed column lists jobs emit."""

from __future__ import annotations

RECORDING = "recording_id"
LINE = "line_no"
TIME = "timestamp"

# The 19 scalar channels of a recording file, in the samples table's column order.
SCALAR_CHANNELS = [
    "car0_velocity",
    "throttle",
    "brakes",
    "engine_rpm",
    "wheel_position",
    "car0_wheel0_rot_vel",
    "car0_wheel1_rot_vel",
    "car0_wheel2_rot_vel",
    "car0_wheel3_rot_vel",
    "car0_rpm",
    "car0_engine_rpm",
    "car0_velocity_vehicle",
    "car0_velocity_driveline",
    "car0_engine_load",
    "car0_engine_torque",
    "car0_shift_up",
    "car0_shift_down",
    "car0_indicator_left_trigger",
    "car0_indicator_right_trigger",
]

# timestamp plus the scalar channels: every numeric column of a recording.
NUMERIC_COLUMNS = [TIME] + SCALAR_CHANNELS

# Packed platform pose cells: position "x,y,z" and scalar-last quaternion "x,y,z,w".
POSITION = "rrp_pos"
QUATERNION = "rrp_quat"
PACKED_COLUMNS = [POSITION, QUATERNION]

# Every channel column of the samples table, numeric and packed.
ALL_CHANNEL_COLUMNS = NUMERIC_COLUMNS + PACKED_COLUMNS

WHEEL_SPEEDS = [
    "car0_wheel0_rot_vel",
    "car0_wheel1_rot_vel",
    "car0_wheel2_rot_vel",
    "car0_wheel3_rot_vel",
]
WHEEL_AVERAGE = "car0_wheel_avg_rot_vel"

# Channels the joint sample table leaves out: redundant engine-speed and speed exports,
# and the wheel speeds once merged into their average.
REDUNDANT_CHANNELS = ["car0_rpm", "car0_engine_rpm", "car0_velocity_vehicle"]

# The 13 channels of the joint sample table, in output order.
JOINT_CHANNELS = [
    "car0_velocity",
    "throttle",
    "brakes",
    "engine_rpm",
    "wheel_position",
    "car0_velocity_driveline",
    "car0_engine_load",
    "car0_engine_torque",
    "car0_shift_up",
    "car0_shift_down",
    "car0_indicator_left_trigger",
    "car0_indicator_right_trigger",
    WHEEL_AVERAGE,
]

# Channels of the warping-distance feature sequence, in vector order.
DTW_CHANNELS = ["car0_velocity", "throttle", "brakes", "engine_rpm"]

# Window statistics, in column order.
STATS = ["mean", "min", "max", "std"]

ENSEMBLE_WINDOW = 50
DTW_WINDOW = 100
