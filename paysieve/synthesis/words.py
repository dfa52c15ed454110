"""Placeholder values for synthetic columns that no rule or metric depends on."""

FIRST_NAMES = (
    "Alvor Belka Corvin Dalia Ebrin Farla Gorin Hesta Ilvar Jonel "
    "Kerra Lomir Mirel Norva Orlan Pelia Quorin Ravel Selka Torvi"
).split()
LAST_NAMES = (
    "Arnwick Brelloy Castrem Dunvale Elmark Fenrow Galtree Holvane Istrel Jarmond "
    "Kelbrook Lanterre Morvane Neldry Ostwin Parvell Quillon Rostane Selwick Tarnell"
).split()

DEVICES = ("android", "ios", "web")
